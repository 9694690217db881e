"""Micro-batch maintenance of the model and the refresh jobs."""
