"""Column expressions for items, itemsets and their text formats. All of them run in the JVM."""
