"""Column-expression builders: scalar helpers and row-wise reductions over wide rows."""
