"""Readers and writers: text lines, raw files, side lists, stored count tables."""
