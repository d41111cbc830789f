"""Jobs that load, restore, repair and check the mirror tables."""
