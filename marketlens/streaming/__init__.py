"""Structured Streaming jobs over arriving listing rows and fit timings.

Every job records its progress in a checkpoint folder and writes through a
sink that tolerates replays, so a stop at any point followed by a restart
with the same checkpoint loses nothing and writes nothing twice.
"""
