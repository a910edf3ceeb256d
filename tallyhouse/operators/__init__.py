"""Reusable DataFrame transformations that tolerate data skew from hot keys."""
