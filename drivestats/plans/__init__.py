"""Pipelines: jobs that read, compute several results and write them.

Unlike operators, pipelines run actions (writes), and they release any
intermediate they persist before returning.
"""
