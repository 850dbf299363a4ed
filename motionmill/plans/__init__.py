"""End-to-end batch jobs composed from sources and operators."""
