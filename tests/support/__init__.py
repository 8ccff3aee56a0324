"""Test data builders, slow but simple reference implementations, and comparison helpers."""
