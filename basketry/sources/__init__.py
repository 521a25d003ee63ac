"""Readers, parsers, quarantines and writers for till exports and review pairs."""
