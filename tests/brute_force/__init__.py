"""Brute-force reference implementations of the jobs on lists of dicts. They share no code with the library."""
