"""Readers of the source systems, the warehouse store and the snapshot sink."""
