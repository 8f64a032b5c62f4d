-- uses: observations
SELECT route_id, count(*) AS observations, count(DISTINCT vehicle_id) AS vehicles, max(ingested) AS last_seen,
       (
           SELECT if(count(DISTINCT r.route_id) = 1, min(r.route_id), NULL)
           FROM feed_routes r
           WHERE lower(trim(r.route_id)) = lower(trim(o.route_id))
       ) AS probable_route_id
FROM observations o ANTI JOIN feed_routes USING (route_id)
WHERE route_id IS NOT NULL
GROUP BY route_id
