"""Compositions of operators into lake jobs: each reads and writes zones."""
