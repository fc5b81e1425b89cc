"""Lazy DataFrame operators: flattening, checks, loads and league reports."""
