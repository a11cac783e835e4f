"""Structured Streaming jobs over arriving staged files.

Each upload lands as one file of staged fact rows in a landing folder.  The jobs read that
folder with the file source, checkpoint which files they have taken, and write each
micro-batch idempotently (a replayed batch overwrites its own output), so a stop and restart
from the same checkpoint neither loses nor repeats a file.
"""
