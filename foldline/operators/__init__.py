"""Dictionaries, features, profiling, learners and evaluation as DataFrame operators."""
