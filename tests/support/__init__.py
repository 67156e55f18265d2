"""Test helpers: basic geometry, brute-force reference implementations, and test data builders."""
