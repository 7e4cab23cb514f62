"""Generic DataFrame operators used by the retail plans."""
