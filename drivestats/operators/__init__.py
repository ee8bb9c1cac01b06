"""Relational operators over readings and saved results.

Almost all are pure ``DataFrame -> DataFrame`` functions that never
collect, cache or change settings, so Catalyst sees each one as part of
a single plan and can prune columns, push filters into the scan and fuse
stages.  The few that need a small intermediate more than once
(reconciling every run with its reference run, the heavy-hitter summary)
checkpoint that intermediate to the shared checkpoint folder or read a
scalar from it, and say so in their docstrings.
"""
