"""Column-level functions: wire-format parsing, number and time reading."""
