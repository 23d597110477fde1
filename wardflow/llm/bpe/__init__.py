"""Byte-level byte pair encoding (BPE): pre-tokenize text into pieces, then merge each piece's bytes into tokens."""
