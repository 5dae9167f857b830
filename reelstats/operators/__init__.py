"""DataFrame operators. Each takes DataFrames and returns a lazy DataFrame;
none triggers an action except where it says so."""
