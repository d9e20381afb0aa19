"""Readers and parsers for message exports, complaint records and polygon layers."""
