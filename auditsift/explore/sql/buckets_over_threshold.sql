-- uses: buckets_by_breadth
SELECT * FROM buckets_by_breadth WHERE distinct_apis >= 3
