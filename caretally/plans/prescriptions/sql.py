"""DuckDB SQL queries for the prescription results."""

from caretally.plans.bookings.sql import (
    BOOKING_DAYS,
    BOOKING_NAME,
    BOOKINGS_WITHOUT_SUBTOTALS,
    DATED_BOOKINGS,
    SLOT_LABEL,
)
from caretally.plans.sql_terms import (
    RULE_UNIT,
    RUN_DATE,
    loose_date,
    lenient_timestamp,
    start_of_week,
    percent,
)

STAGED_PRESCRIPTIONS = (
    f"SELECT * REPLACE ({loose_date('issued_on')} AS issued_on) FROM prescriptions"
)

DATED_PRESCRIPTIONS = f"""
SELECT * REPLACE (upper(patient) AS patient), {RULE_UNIT} AS unit
FROM ({STAGED_PRESCRIPTIONS}) WHERE patient IS NOT NULL AND issued_on IS NOT NULL"""

PRESCRIPTION_DAYS = f"""
SELECT * FROM ({DATED_PRESCRIPTIONS}) QUALIFY row_number() OVER (PARTITION BY patient, issued_on ORDER BY seq) = 1"""

_DAYS_CTE = f"WITH p AS ({PRESCRIPTION_DAYS}), b AS ({BOOKING_DAYS})"
_SAME_DAY_CONDITION = "b.patient = p.patient AND b.slot_date = p.issued_on"
_COUNTS = "count(*) FILTER (backed) AS numerator, count(*) AS denominator"
_PCT_SCALED_FIRST = "round_even((100 * numerator)::DOUBLE / denominator, 0)::BIGINT"
_POINTS = "CASE WHEN pct < 40 THEN 0 WHEN pct < 60 THEN 1 WHEN pct <= 70 THEN 3 WHEN pct > 70 THEN 5 END"

DAYS_WITH_BACKED_FLAG = f"{_DAYS_CTE} SELECT *, EXISTS (FROM b WHERE {_SAME_DAY_CONDITION} AND valid) AS backed FROM p"

MEASURED_DAYS = f"""
SELECT *, {start_of_week("issued_on")} AS week_start FROM ({DAYS_WITH_BACKED_FLAG})
WHERE issued_on < {RUN_DATE} AND facility IS NOT NULL"""

FACILITY_BACKING_COUNTS = (
    f"SELECT facility, {_COUNTS} FROM ({MEASURED_DAYS}) GROUP BY facility"
)

BOOKING_COMPLIANCE_BY_FACILITY = (
    f"SELECT *, {_PCT_SCALED_FIRST} AS pct FROM ({FACILITY_BACKING_COUNTS})"
)

BOOKING_COMPLIANCE = f"""
SELECT coalesce(unit, 'Итого') AS unit, unit IS NULL AS is_total, numerator, denominator, {percent()} AS pct
FROM (SELECT unit, {_COUNTS} FROM ({MEASURED_DAYS}) GROUP BY ROLLUP (unit))"""

BOOKING_COMPLIANCE_POINTS = f"""
WITH weekly AS (
    SELECT week_start, coalesce(unit, 'Итого') AS unit, unit IS NULL AS is_total, numerator, denominator,
        {percent()} AS pct, {_POINTS} AS points
    FROM (SELECT week_start, unit, {_COUNTS} FROM ({MEASURED_DAYS}) GROUP BY week_start, ROLLUP (unit)))
SELECT w.*, w.pct - earlier.pct AS pct_change
FROM weekly w LEFT JOIN weekly earlier
    ON earlier.unit = w.unit AND earlier.is_total = w.is_total AND earlier.week_start = w.week_start - 7"""

BOOKING_COMPLIANCE_SHORTFALL = f"""
WITH tried AS (
    SELECT *, {percent("(numerator + extra)")} AS pct, {_POINTS} AS points
    FROM (
        SELECT *, unnest(range(denominator - numerator + 1)) AS extra
        FROM (SELECT unit, {_COUNTS} FROM ({MEASURED_DAYS}) WHERE issued_on >= '2024-01-15' GROUP BY ROLLUP (unit))))
SELECT coalesce(now.unit, 'Итого') AS unit, now.unit IS NULL AS is_total, now.numerator, now.denominator, now.pct,
    now.points, CASE now.points WHEN 0 THEN 1 WHEN 1 THEN 3 WHEN 3 THEN 5 END AS next_points,
    min(better.extra) AS days_needed
FROM tried now LEFT JOIN tried better ON better.unit IS NOT DISTINCT FROM now.unit AND better.points > now.points
WHERE now.extra = 0 GROUP BY ALL"""

_NORMALIZED_PATIENT = r"""trim(regexp_replace(
    translate(nfc_normalize(upper(patient)), 'ABCEHKMOPTXYЁ' || chr(160), 'АВСЕНКМОРТХУЕ '), '\s+', ' ', 'g'))"""

BOOKING_COMPLIANCE_LENIENT_NAMES = f"""
SELECT unit, is_total, typed.pct, tidied.pct AS lenient_pct, tidied.pct - typed.pct AS lost_to_typing
FROM ({BOOKING_COMPLIANCE}) typed FULL JOIN (
    WITH prescriptions AS (SELECT * REPLACE ({_NORMALIZED_PATIENT} AS patient) FROM prescriptions),
    bookings AS (SELECT * REPLACE ({_NORMALIZED_PATIENT} AS patient) FROM bookings)
    {BOOKING_COMPLIANCE}) tidied USING (unit, is_total)"""

BOOKING_COMPLIANCE_CUBE = f"""
SELECT grouping(unit, category, week_start)::INT AS level, unit, category, week_start, {_COUNTS}, {percent()} AS pct
FROM ({MEASURED_DAYS}) GROUP BY CUBE (unit, category, week_start) HAVING count(*) > 0"""

BOOKING_COMPLIANCE_RESTATEMENT = f"""
WITH p AS (SELECT DISTINCT patient, issued_on FROM ({DATED_PRESCRIPTIONS}) WHERE loaded_at < issued_on + 1),
b AS (
    SELECT * FROM ({DATED_BOOKINGS}) WHERE loaded_at < slot_date + 1
    QUALIFY row_number() OVER (PARTITION BY patient, slot_date ORDER BY seq) = 1),
early AS (
    SELECT issued_on, count(*) AS days, count(*) FILTER (valid) AS backed
    FROM p LEFT JOIN b ON {_SAME_DAY_CONDITION} GROUP BY issued_on),
final AS (SELECT issued_on, {_COUNTS} FROM ({DAYS_WITH_BACKED_FLAG}) WHERE issued_on < {RUN_DATE} GROUP BY issued_on)
SELECT issued_on, coalesce(days, 0) AS early_days, coalesce(backed, 0) AS early_backed,
    {percent("backed", "days")} AS early_pct,
    denominator AS final_days, numerator AS final_backed, {percent()} AS final_pct
FROM final LEFT JOIN early USING (issued_on)"""

UNBOOKED_PRESCRIPTIONS = f"""{_DAYS_CTE}
SELECT seq, unit, facility, rx_number, issued_on, doctor, insurance_no, patient, category, address, drug, quantity
FROM p WHERE issued_on >= {RUN_DATE} AND patient NOT IN (SELECT patient FROM b WHERE valid)"""

NO_SHOW_PRESCRIPTIONS = f"""{_DAYS_CTE}
SELECT b.seq AS booking_seq, b.unit AS booking_unit, room, b.patient, {SLOT_LABEL} AS slot_label,
    rx_number, doctor, category, address, drug, quantity, p.unit
FROM b JOIN p ON {_SAME_DAY_CONDITION} WHERE status = 'Неявка' AND slot_date < {RUN_DATE}"""

UNBACKED_PRESCRIPTION_REASONS = f"""{_DAYS_CTE}
SELECT p.seq, p.unit, p.patient, issued_on, b.seq AS booking_seq, CASE
    WHEN b.seq IS NULL THEN CASE WHEN p.patient IN (SELECT patient FROM b) THEN 'other_day' ELSE 'never_booked' END
    WHEN EXISTS (
        FROM ({DATED_BOOKINGS}) other
        WHERE other.patient = b.patient AND other.slot_date = b.slot_date AND other.status = 'Прием состоялся'
    ) THEN 'hidden_attendance'
    WHEN status = 'Неявка' THEN 'no_show'
    WHEN status = 'Запись отменена' THEN 'cancelled'
    WHEN status = 'Запись перенесена' THEN 'moved'
    ELSE 'no_status' END AS reason
FROM p LEFT JOIN b ON {_SAME_DAY_CONDITION} WHERE issued_on < {RUN_DATE} AND valid IS NOT TRUE"""

NEAREST_BOOKING_FOR_PRESCRIPTION = f"""
SELECT p.seq, p.patient, issued_on, b.seq AS booking_seq, room, slot_date, (slot_date - issued_on)::INT AS offset_days
FROM ({DAYS_WITH_BACKED_FLAG}) p LEFT JOIN (SELECT * FROM ({BOOKING_DAYS}) WHERE valid) b
    ON b.patient = p.patient AND slot_date BETWEEN issued_on - 3 AND issued_on + 3
WHERE NOT backed QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY abs(offset_days), offset_days) = 1"""

EARLY_REPEAT_PRESCRIPTIONS = f"""
WITH kept AS (
    SELECT min(seq) AS seq, insurance_no, drug, facility, issued_on FROM ({STAGED_PRESCRIPTIONS}) GROUP BY ALL)
SELECT later.*, earlier.seq AS previous_seq, earlier.facility AS previous_facility,
    (later.issued_on - earlier.issued_on)::INT AS gap_days
FROM kept later JOIN kept earlier
    ON earlier.insurance_no = later.insurance_no AND earlier.drug = later.drug AND earlier.facility <> later.facility
WHERE gap_days BETWEEN 1 AND 7 OR (gap_days = 0 AND earlier.seq < later.seq)
QUALIFY row_number() OVER (PARTITION BY later.seq ORDER BY earlier.issued_on DESC, earlier.seq DESC) = 1"""

ISSUE_TIMES = f"SELECT seq, issued_on, {lenient_timestamp('issued_on')} AS issued_at FROM prescriptions"

PRESCRIPTION_NAME_KEYS = (
    "SELECT seq, patient, upper(patient) AS name_key FROM prescriptions"
)

PRESCRIPTION_UNITS = f"SELECT seq, facility, {RULE_UNIT} AS unit FROM prescriptions"

FIRST_PRESCRIPTIONS = f"SELECT seq, patient, issued_on, facility, rx_number, doctor FROM ({PRESCRIPTION_DAYS})"

PRESCRIPTIONS_BY_USE = f"""
SELECT seq, patient, issued_on, CASE WHEN issued_on < {RUN_DATE} THEN 'indicator' ELSE 'worklist' END AS used_in
FROM ({DATED_PRESCRIPTIONS})"""

SAME_DAY_PAIRS = f"""{_DAYS_CTE}
SELECT p.seq, b.seq AS booking_seq, p.patient, issued_on, room, status, valid FROM p JOIN b ON {_SAME_DAY_CONDITION}"""

NEVER_BOOKED_PRESCRIPTIONS = f"""
SELECT seq, patient, issued_on, facility FROM ({DATED_PRESCRIPTIONS})
ANTI JOIN (SELECT {BOOKING_NAME} AS name FROM ({BOOKINGS_WITHOUT_SUBTOTALS})) ON name = patient"""

UNIT_BACKING_COUNTS = f"""
SELECT unit, count(DISTINCT facility) AS facilities, {_COUNTS}, {percent()} AS pct
FROM ({MEASURED_DAYS}) GROUP BY unit"""

DOCTOR_BACKING_SHARES = f"""
SELECT doctor, {_COUNTS}, {percent()} AS pct, {_PCT_SCALED_FIRST} AS pct_scaled_first
FROM ({MEASURED_DAYS}) GROUP BY doctor"""

FACILITY_POINTS = (
    f"SELECT facility, pct, {_POINTS} AS points FROM ({BOOKING_COMPLIANCE_BY_FACILITY})"
)

RECONCILE_STAGED_DAYS = f"""{_DAYS_CTE}
SELECT p.seq, p.patient, issued_on, p.unit, b.seq AS booking_seq, status, coalesce(valid, false) AS backed
FROM p LEFT JOIN b ON {_SAME_DAY_CONDITION}"""
