"""Readers and writers: landed topic records, research tables, the point store, exports."""
