"""DataFrame -> DataFrame building blocks.  Nothing here triggers an action
except where a docstring says so."""
