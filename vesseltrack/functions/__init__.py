"""Column-expression helpers: text fields, epochs, geometry, time buckets, rendering."""
