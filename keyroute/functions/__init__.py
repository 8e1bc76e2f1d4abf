"""Column-level building blocks: frame codecs, text line codecs and key rules."""
