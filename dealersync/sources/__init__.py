"""Readers (lake, catalog, change feed, raw folders), writers and catalog tables."""
