"""Re-export the library's shared Bloom filter for the corpus operators."""

from borrowdesk.operators.prefilter import PROBES, probably_among, probed_bits

__all__ = ["PROBES", "probably_among", "probed_bits"]
