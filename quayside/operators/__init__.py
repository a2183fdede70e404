"""Transformations from DataFrames to a DataFrame. None of them knows where its input is stored.

Most only build a plan. Those that loop, or use a costly result twice, run jobs through ``staging``.
"""
