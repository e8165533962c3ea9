"""Named jobs over a tables folder: each reads the raw tables it needs,
composes operators into one plan and returns the result as a DataFrame."""
