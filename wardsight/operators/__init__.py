"""Reusable operators that transform DataFrames or fit small models to them."""
