"""Graph operators over edge DataFrames (`src`, `dst`, optional graph keys)."""
