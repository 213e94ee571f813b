"""Readers for stored bars, vendor exports, quote responses and listing pages."""
