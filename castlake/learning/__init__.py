"""Models that predict values reported as missing by the catalog's data tests."""
