"""Generic distributed DataFrame operators that tolerate data skew."""
