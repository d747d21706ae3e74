-- One column per attack-type category (lower-case names), absent combinations 0.
SELECT service,
       count(*) FILTER (WHERE attack_cat = 'Analysis') AS analysis,
       count(*) FILTER (WHERE attack_cat = 'Backdoor') AS backdoor,
       count(*) FILTER (WHERE attack_cat = 'DoS') AS dos,
       count(*) FILTER (WHERE attack_cat = 'Exploits') AS exploits,
       count(*) FILTER (WHERE attack_cat = 'Fuzzers') AS fuzzers,
       count(*) FILTER (WHERE attack_cat = 'Generic') AS generic,
       count(*) FILTER (WHERE attack_cat = 'Normal') AS normal,
       count(*) FILTER (WHERE attack_cat = 'Reconnaissance') AS reconnaissance,
       count(*) FILTER (WHERE attack_cat = 'Shellcode') AS shellcode,
       count(*) FILTER (WHERE attack_cat = 'Worms') AS worms,
       count(*) FILTER (WHERE attack_cat IN ('Analysis', 'Backdoor', 'DoS', 'Exploits', 'Fuzzers', 'Generic', 'Normal',
                                             'Reconnaissance', 'Shellcode', 'Worms')) AS total
FROM clean_flows GROUP BY service
