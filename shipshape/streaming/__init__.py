"""Structured Streaming jobs: extracts arrive as files, results are kept
current incrementally, and progress lives in checkpoints below the shared
folder so a stopped job resumes without losing or repeating rows."""
