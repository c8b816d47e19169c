-- Ordered pairs of items with at least two common buyers.
WITH purchases AS {{purchases}}
SELECT a.itemid, b.itemid AS partner, count(*) AS n_buyers
FROM purchases AS a JOIN purchases AS b ON a.visitorid = b.visitorid AND a.itemid <> b.itemid
GROUP BY ALL
HAVING count(*) >= 2
