-- From `signals` (run, sample_idx, ax, ay, az, svm, rate, low, high, n): the rows as `filtered` by
-- a Butterworth band-pass of order n <= 4. It runs sample by sample through a cascade of sections
-- (b0 + b2 z^-2) / (1 + a1 z^-1 + a2 z^-2), designed from the poles of the analog prototype.
sections AS (
    SELECT run, k,
           tan(pi() * high / rate) - tan(pi() * low / rate) AS width,
           tan(pi() * high / rate) * tan(pi() * low / rate) AS centre2,
           pi() * (2 * (k // 2) + n + 1) / (2 * n) AS angle,
           width * width / 4 * cos(2 * angle) - centre2 AS square_re,
           width * width / 4 * sin(2 * angle) AS square_im,
           (1 - 2 * (k % 2)) * pow(square_re * square_re + square_im * square_im, 0.25) AS root,
           width / 2 * cos(angle) + root * cos(atan2(square_im, square_re) / 2) AS re,
           width / 2 * sin(angle) + root * sin(atan2(square_im, square_re) / 2) AS im,
           if(n % 2 = 1 AND k = n - 1, width, -2 * re) AS p,
           if(n % 2 = 1 AND k = n - 1, centre2, re * re + im * im) AS q,
           1 + p + q AS a0,
           if(k < n, {b0: width / a0, b2: -width / a0, a1: 2 * (q - 1) / a0, a2: (1 - p + q) / a0},
                     {b0: 1e0, b2: 0e0, a1: 0e0, a2: 0e0}) AS section
    FROM (
        SELECT *, unnest([0, 1, 2, 3]) AS k FROM (
            SELECT DISTINCT run, rate, low, high, n FROM signals
        )
    )
),
cascades AS (SELECT run, list(section ORDER BY k) AS s FROM sections GROUP BY run),
steps AS MATERIALIZED (
    SELECT run, sample_idx, i, unnest([1, 2, 3]) AS axis, unnest([ax, ay, az]) AS x
    FROM (SELECT *, row_number() OVER (PARTITION BY run ORDER BY sample_idx) AS i FROM signals)
),
walk AS (
    WITH RECURSIVE state(
        run, axis, i, sample_idx, a, b, c, d, y, ua, wa, ub, wb, uc, wc, ud, wd
    ) AS (
        SELECT run, unnest([1, 2, 3]), 0::BIGINT, NULL::BIGINT, s[1], s[2], s[3], s[4],
               0e0, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0
        FROM cascades
        UNION ALL
        SELECT run, axis, i + 1, next_idx, a, b, c, d, yd,
               wa - a.a1 * ya, a.b2 * x - a.a2 * ya, wb - b.a1 * yb, b.b2 * ya - b.a2 * yb,
               wc - c.a1 * yc, c.b2 * yb - c.a2 * yc, wd - d.a1 * yd, d.b2 * yc - d.a2 * yd
        FROM (
            SELECT state.*, steps.sample_idx AS next_idx, x, a.b0 * x + ua AS ya,
                   b.b0 * ya + ub AS yb, c.b0 * yb + uc AS yc, d.b0 * yc + ud AS yd
            FROM state
            JOIN steps
              ON steps.run = state.run AND steps.axis = state.axis AND steps.i = state.i + 1
        )
    )
    SELECT run, sample_idx, max(y) FILTER (axis = 1) AS ax, max(y) FILTER (axis = 2) AS ay,
           max(y) FILTER (axis = 3) AS az
    FROM state GROUP BY ALL
),
filtered AS (
    SELECT signals.* EXCLUDE (ax, ay, az, svm), w.ax, w.ay, w.az,
           sqrt(w.ax * w.ax + w.ay * w.ay + w.az * w.az) - 1 AS excess,
           if(excess < 0, 0, excess) AS svm
    FROM signals JOIN walk w USING (run, sample_idx)
)
