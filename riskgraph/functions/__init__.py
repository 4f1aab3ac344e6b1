"""Column expressions. All are evaluated inside the JVM, row by row, without a shuffle."""
