"""Supply-chain reports built on the mirror tables."""
