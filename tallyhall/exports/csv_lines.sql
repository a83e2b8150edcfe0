select distinct line_id,
    concat(
        line_id, ',',
        if(regexp_matches(period_name, '[,"\r\n]'), '"' || replace(period_name, '"', '""') || '"', period_name), ',',
        ledger_date, ',',
        if(regexp_matches(account, '[,"\r\n]'), '"' || replace(account, '"', '""') || '"', account), ',',
        if(regexp_matches(cost_centre, '[,"\r\n]'), '"' || replace(cost_centre, '"', '""') || '"', cost_centre), ',',
        net, ',',
        if(regexp_matches(description, '[,"\r\n]'), '"' || replace(description, '"', '""') || '"', description), ',',
        replace(strftime(posted_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
    ) as line,
    strlen(line) + 2 as n_bytes
from ledger_lines
