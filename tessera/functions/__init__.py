"""Column-level building blocks: keys, money, labels, windows and JSON helpers."""
