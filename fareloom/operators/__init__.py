"""Generic DataFrame operators that stay parallel under heavy key skew.

They are domain-agnostic: callers supply column names. Temporary columns start with an underscore.
"""
