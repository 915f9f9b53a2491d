"""The catalogue's questions, each a function returning a lazy DataFrame."""
