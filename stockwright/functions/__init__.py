"""Helpers for building column expressions.

Most helpers take and return Spark SQL fragments, which keeps formulas readable and sends each one
to the JVM in a single call. Only column names, validated numbers and dates are interpolated;
free text such as a marketplace or a batch ID is always passed as a literal column.
"""
