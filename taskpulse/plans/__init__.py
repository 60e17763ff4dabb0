"""DataFrame-level reports and datasets built from a raw extract."""
