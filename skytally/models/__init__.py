"""Fitted models, with support for DataFrame inference, saving and loading."""
