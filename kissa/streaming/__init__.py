"""Incremental and streaming maintenance of the order table and its daily visits."""
