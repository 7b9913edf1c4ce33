"""Column expressions shared by cleaning, modelling and reports.

All are built-in Spark SQL expressions, so they stay inside whole-stage codegen.
"""
