"""Per-day metric operators over the event logs."""
