"""Tests for the corpus operators. All texts, addresses, keys and archives are synthetic."""
