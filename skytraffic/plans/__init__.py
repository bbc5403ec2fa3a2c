"""Analyses as pure DataFrame -> DataFrame functions."""
