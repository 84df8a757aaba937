"""The business questions, one function per question over DataFrames."""
