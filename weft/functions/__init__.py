"""Column expressions. Every function here returns a native Spark ``Column``
unless its docstring says it runs Python on the executors."""
