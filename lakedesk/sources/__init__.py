"""Readers for the lake: the landing log, folder listings and catalog tables."""
