"""The core jobs: loading, narrowing and validating the inputs, and building the panel.

A job takes a session and the folder of the input tables, and returns a DataFrame. Jobs that write tables
also take an ``output`` folder.
"""
