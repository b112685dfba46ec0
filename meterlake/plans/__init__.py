"""Jobs that write layers: bronze, silver, gold, marts, warehouse and the full refresh."""
