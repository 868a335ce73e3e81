"""Friendship graph analytics: connectivity, influence and whether users review businesses after their friends."""
