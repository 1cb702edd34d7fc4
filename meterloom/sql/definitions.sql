WITH
-- The standard point names and their units.
standard AS (
    SELECT unnest(string_split(points, ' ')) AS point_name, units
    FROM (VALUES
        ('amperes', 'Current Current_A Current_B Current_C'),
        ('hertz', 'Frequency'),
        ('no-units', 'PF PF_A PF_B PF_C'),
        ('volts', 'Volts_AB Volts_AN Volts_BC Volts_BN Volts_CA Volts_CN Volts_LL Volts_LN'),
        ('kilovolt-amperes-reactive', 'kVAR kVAR_Demand'),
        ('kilovolt-amperes', 'kVA kVA_Demand'),
        ('kilowatts', 'kW kW_A kW_B kW_C kWh_rec'),
        ('kilowatt-hours', 'kWh'),
        ('degrees-fahrenheit', 'Temperature'),
        ('cubic-feet-per-hour', 'GasFlowRate_Unscaled'),
        ('cubic-feet', 'GasFlowTotal_Unscaled'),
        ('us-gallons-per-minute', 'WaterFlowRate'),
        ('us-gallons', 'WaterFlowTotal water_volume_accumulator')
    ) AS listed(units, points)
),
-- Cell texts that mean "no value".
null_tokens AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),
cleaned AS (
    SELECT
        file_id,
        row_no,
        CASE WHEN building NOT IN (FROM null_tokens) THEN building END AS building,
        CASE WHEN device NOT IN (FROM null_tokens) THEN device END AS device,
        CASE WHEN time_text NOT IN (FROM null_tokens) THEN time_text END AS time_text,
        CASE WHEN point_name NOT IN (FROM null_tokens) THEN point_name END AS point_name,
        CASE WHEN value_text NOT IN (FROM null_tokens) THEN value_text END AS value_text
    FROM staged_rows
),
time_fields AS (
    SELECT
        time_text,
        CASE WHEN time_text[5] = '-'
            THEN regexp_extract(
                time_text,
                '^(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?(Z|[+-]\d\d(?::?\d\d)?)?)?$',
                ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'zone'])
            ELSE regexp_extract(
                time_text,
                '^(\d{4})(\d\d)(\d\d)(?:T(\d\d)(\d\d)(\d\d)()(Z|[+-]\d\d(?::?\d\d)?)?)?$',
                ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'zone'])
        END AS f
    FROM (SELECT DISTINCT time_text FROM cleaned WHERE time_text IS NOT NULL)
),
shown_times AS (
    SELECT
        *,
        CASE WHEN f.y > '0000' AND f.h < '24' AND f.mi < '60' AND f.s < '60' THEN try_cast(
            format('{}-{}-{} {:0>2}:{:0>2}:{:0>2}.{:0<6}', f.y, f.mo, f.d, f.h, f.mi, f.s, f.fraction[:6])
            AS TIMESTAMP)
        END AS shown
    FROM time_fields
),
time_texts AS (
    SELECT
        time_text,
        CASE WHEN shown IS NULL THEN 'bad' WHEN f.zone = '' THEN 'ok' ELSE 'zoned' END AS form,
        CASE WHEN f.zone = '' THEN shown END AS wall_time
    FROM shown_times
),
-- The instants at which Pacific clocks show each wall time: none, one or two.
instants AS (
    SELECT
        wall_time,
        list_filter(
            [wall_time + INTERVAL 7 HOUR, wall_time + INTERVAL 8 HOUR],
            lambda t: timezone('America/Los_Angeles', timezone('UTC', t)) = wall_time
        ) AS fitting
    FROM (SELECT wall_time FROM meter_feed UNION SELECT wall_time FROM time_texts)
    WHERE wall_time IS NOT NULL
),
clock AS (
    SELECT
        wall_time,
        ['nonexistent', 'ok', 'ambiguous'][len(fitting) + 1] AS status,
        CASE WHEN len(fitting) = 1 THEN fitting[1] + INTERVAL 15 MINUTE END AS utc_time,
        timezone('America/Los_Angeles', timezone('UTC', utc_time)) AS local_time,
        local_time::DATE AS local_date,
        replace(strftime(local_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
            || '-0' || date_diff('hour', local_time, utc_time) || ':00' AS time_label
    FROM instants
),
parsed AS (
    SELECT
        *,
        (building || device || time_text || point_name || value_text) IS NOT NULL AS complete,
        try_cast(regexp_extract(
            trim(replace(value_text, ',', ''), ' '),
            '(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)$'
        ) AS DOUBLE) AS reading
    FROM cleaned LEFT JOIN time_texts USING (time_text) LEFT JOIN clock USING (wall_time)
),
usable_rows AS (
    FROM parsed WHERE complete AND wall_time IS NOT NULL AND isfinite(reading)
),
file_samples AS (
    SELECT file_id, building, device, point_name, utc_time, avg(reading) AS reading
    FROM usable_rows WHERE utc_time IS NOT NULL GROUP BY ALL
),
usable_feed AS (
    FROM meter_feed JOIN clock USING (wall_time)
    WHERE (building || device || point_name) IS NOT NULL AND isfinite(reading)
),
timed_feed AS (
    FROM usable_feed WHERE utc_time IS NOT NULL
),
samples AS (
    SELECT building, device, point_name, utc_time, local_time, local_date, avg(reading) AS reading
    FROM timed_feed GROUP BY ALL
),
-- Each device's name as it appears in paths.
stems AS (
    SELECT
        building,
        device,
        replace(url_encode(building || '_' || device), '~', '%7E') AS stem
    FROM (SELECT building, device FROM staged_rows UNION SELECT building, device FROM meter_feed)
),
file_devices AS (
    SELECT
        file_id,
        building,
        device,
        count(*) AS source_rows,
        count(DISTINCT time_text) FILTER (complete) AS data_rows,
        min(local_date) FILTER (complete) AS start_date,
        max(local_date) FILTER (complete) AS end_date
    FROM parsed WHERE (building || device) IS NOT NULL GROUP BY ALL
),
row_faults AS (
    SELECT
        file_id,
        count(*) AS data_rows,
        CASE
            WHEN bool_or(value_text IS NOT NULL AND reading IS NULL) THEN 'NON_NUMERIC_VALUE'
            WHEN bool_or(complete AND form = 'bad') THEN 'BAD_TIMESTAMP'
            WHEN bool_or(complete AND form = 'zoned') THEN 'ZONED_TIMESTAMP'
            WHEN bool_or(complete AND status = 'nonexistent') THEN 'NONEXISTENT_TIME'
            WHEN file_id IN (SELECT file_id FROM file_devices WHERE start_date IS NULL)
                THEN 'NO_VALID_TIMESTAMP'
        END AS error_code
    FROM parsed GROUP BY file_id
),
sound_files AS (
    SELECT file_id FROM row_faults WHERE error_code IS NULL
),
exports AS (
    SELECT
        *,
        stem || '_' || start_date || '_' || end_date AS folder,
        row_number() OVER (PARTITION BY folder ORDER BY file_id DESC, building DESC) = 1 AS survives
    FROM file_devices JOIN sound_files USING (file_id) JOIN stems USING (building, device)
),
exported_values AS (
    SELECT folder, time_text, utc_time, point_name, printf('%.10g', avg(reading))::DOUBLE AS reading
    FROM exports JOIN parsed USING (file_id, building, device)
    WHERE survives AND complete
    GROUP BY folder, time_text, utc_time, point_name
    HAVING NOT isnan(avg(reading))
)
