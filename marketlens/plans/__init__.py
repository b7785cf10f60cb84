"""End-to-end study workflows composed from the operators."""
