"""Output sinks: the warehouse, batch tables and scratch folders."""
