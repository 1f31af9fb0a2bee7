-- Files X/X of the landing listing.
WITH {deliveries}
SELECT source, string_split(source, '/')[-1] AS delivery, bytes FROM deliveries
