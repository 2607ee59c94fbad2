-- Those rows of `candidates` that lie in their own listing's window.
SELECT *, if(count(*) FILTER (gap <= 90) OVER (PARTITION BY own.listing_id) >= 3, 90, 150)
              AS window_used_mins
FROM candidates QUALIFY gap <= window_used_mins
