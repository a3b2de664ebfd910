"""Lending dashboard tables: measures, dimensions and page datasets."""
