"""Governed publishing: pseudonymization, signed versions, access control and audit chains."""
